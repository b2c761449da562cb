"""Batch jobs that turn raw input into files, tables or messages for downstream consumers."""
