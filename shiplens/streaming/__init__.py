"""Incremental maintenance of processed orders and the route summary.

New order-line loads arrive as files (a stream) or as load cut-offs (a
batch upsert). Both feed the same idempotent merge, so replays after a stop
change nothing.
"""
