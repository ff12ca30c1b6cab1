"""Text mining on Spark: word frequencies, lexicon sentiment and topic models for large corpora."""

from inkmill.session import build_session
from inkmill.sources.library import Library

__all__ = ["Library", "build_session"]
