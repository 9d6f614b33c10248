"""Structured Streaming jobs.

Stateless-per-message jobs and mergeable aggregates run through ``foreachBatch``
into a ledger of append-only tables keyed by micro-batch id (exactly once:
a replayed batch replaces its own partition, and a checkpoint resumes the
stream). Session and lateness semantics use Spark's stateful operators.
"""
