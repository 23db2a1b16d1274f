"""DataFrame operators: words, tables, tasks, request/reply, topic health, ordered scans."""
