"""DataFrame-to-DataFrame operators: word counts, metadata, influence graph, corpus
checks, TF-IDF and neighbour search, sketches and MLlib models."""
