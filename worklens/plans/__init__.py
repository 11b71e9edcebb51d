"""Jobs that write to the warehouse: sync, backfill, publishing and table maintenance."""
