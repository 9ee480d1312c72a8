"""Declared schemas of the operations feeds and typed reading (``Catalog``, ``read_table``, ``read_rooms``)."""
