"""Structured Streaming versions of scoring, daily means, the tuned trend and crawl ingestion.

Each job keeps its progress in a checkpoint folder, so a stopped job resumes
where it stopped.  Scored posts go to Spark's file sink, which commits each
micro-batch exactly once; the foreach-batch jobs write every attempt at a
batch to a fresh folder and their readers use one attempt per batch, so a
replayed batch is never counted twice and nothing is overwritten.
"""
