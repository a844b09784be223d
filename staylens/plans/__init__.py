"""Composed jobs and reports over the batch's operators."""
