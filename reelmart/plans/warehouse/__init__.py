"""The star schema: five dimensions and two fact tables, with full and incremental loads."""
