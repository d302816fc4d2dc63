"""Operations for preparing text corpora that language models train on."""
