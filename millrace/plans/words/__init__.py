"""Word-level text jobs: tokenization, vocabularies, spelling correction, sequences and vectors."""
