"""Writers: topic appends, record logs and current-table snapshots."""
