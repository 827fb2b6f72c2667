"""Batch jobs composed of sources and operators. Each is safe to rerun after an interruption."""
