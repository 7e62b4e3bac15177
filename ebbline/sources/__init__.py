"""Batch and streaming sources, each with an explicit schema."""
