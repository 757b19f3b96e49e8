"""Readers and writers: feed tables, intake, lake files and daily CSV publication."""
