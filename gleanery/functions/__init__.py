"""Row-level rules as built-in column expressions. Nothing here runs Python on the executors."""
