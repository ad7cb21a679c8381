"""Table scans, the message-log reader and table writers."""
