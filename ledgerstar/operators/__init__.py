"""Generic DataFrame operators: validation, ordering, keys, sequences, graphs."""
