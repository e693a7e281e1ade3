"""Readers and writers: input tables, lake tables, catalog files, upstream APIs and serving stores."""
