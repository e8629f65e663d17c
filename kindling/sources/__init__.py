"""Readers and writers: CSV pages and files, versioned catalog tables, a paged remote-dataset connector."""
