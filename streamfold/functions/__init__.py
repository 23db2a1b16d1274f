"""Column functions: UTF-8 text, word tokens, JSON record codecs, 8-byte counts, headers."""
