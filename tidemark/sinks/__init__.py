"""Writers: tables, routed side outputs, upserted snapshots, key-value stores and topics."""
