"""Operations on large text corpora for language-model training."""
