"""Structured Streaming jobs that keep the shop's tables current from the request log.

Each job reads the log as a file stream, drops redelivered copies with a streaming
de-duplication on ``seq`` (its state lives in the query's checkpoint, so a copy in a later
batch is still dropped), and applies every micro-batch with the same operator the batch job
uses.  The tables a batch produces are written under ``<state>/<table>/v=<batch id>``: a replay
of a batch after a failure rewrites the same version from the same previous one, so results do
not depend on where the stream was split or restarted.
"""

from .jobs import (
    request_stream,
    stream_cart_adds,
    stream_clicks,
    stream_commands,
    stream_review_likes,
    stream_searches,
    stream_wish_toggles,
)

__all__ = ["request_stream", "stream_cart_adds", "stream_clicks", "stream_commands", "stream_review_likes",
           "stream_searches", "stream_wish_toggles"]
