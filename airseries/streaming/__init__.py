"""Structured Streaming jobs that keep warehouse tables up to date.

Readings can arrive months late and must still be included, so a watermark could never evict state.
Most jobs are therefore stateless: each micro-batch is aggregated and merged with the matching
stored rows. The jobs in `watermarked` are for feeds with bounded lateness.
"""
