"""DataFrame -> DataFrame operators, usable on batch and streaming inputs
unless a docstring says otherwise."""
