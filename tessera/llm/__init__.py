"""Operators that prepare text collections for training language models.

Each module holds one operator with a general interface; ``jobs`` applies them
to the named tables.  All of them read whole tables and whole texts, keep their
working set per task bounded, and store intermediate tables in the session's
shared checkpoint folder so that a lost executor costs only its own tasks.

Two rules hold everywhere: a null text counts as an empty one, and a null id
ranks after every other id.
"""
