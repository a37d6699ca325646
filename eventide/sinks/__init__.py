"""Writers: log folders and topics, constrained tables, document folders."""
