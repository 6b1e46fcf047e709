"""Operations for preparing text corpora on which language models are trained."""
