"""Writers: counted tables, snapshots, exports, idempotent appends and JDBC."""
