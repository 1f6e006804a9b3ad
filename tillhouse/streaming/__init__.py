"""Structured Streaming jobs that incrementally update warehouse tables as source files arrive.

Rows can arrive weeks late and must not be dropped, so a watermark could never expire state, and a
state store would grow into a second copy of the table. The stored table is therefore the only
state: each micro-batch is reduced and then appended or merged under its batch ID, which makes
replaying a batch after a crash idempotent.
"""
