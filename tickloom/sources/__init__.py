"""Readers and writers at the edges: landed tables, wire decoding and stored layers."""
