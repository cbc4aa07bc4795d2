"""Readers and writers: landed tables, export files, inboxes and message streams."""
