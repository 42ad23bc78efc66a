"""Decoders that validate provider responses and flatten them into long-format rows."""
