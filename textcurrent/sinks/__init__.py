"""Writers: topic directories, per-batch idempotent tables and landed-table maintenance."""
