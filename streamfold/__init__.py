"""streamfold: PySpark jobs for keyed record streams (topics as tables and as streams)."""

__version__ = "0.1.0"
