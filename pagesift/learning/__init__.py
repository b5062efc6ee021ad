"""Models trained on the corpus or on relevance labels. Only fixed-size aggregates are collected to the driver."""
