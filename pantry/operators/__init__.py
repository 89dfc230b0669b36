"""DataFrame transforms over recipe tables.

Every transform takes and returns a DataFrame, passes unrelated columns
through, and works on batch and streaming input alike unless it says so.
"""
