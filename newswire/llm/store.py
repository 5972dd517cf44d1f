"""Intermediate tables that survive the loss of executors."""

from newswire.sources.scratch import shared_root, stored, stored_until

__all__ = ["shared_root", "stored", "stored_until"]
