"""Sources and sinks: tables, ledgers, topics, report files and scratch space."""
