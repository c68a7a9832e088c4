"""The three anomaly detectors as Spark jobs: an isolation forest, an autoencoder and a one-class SVM.

Each takes a DataFrame of feature vectors: key columns, `ts`, `sample_index` and the standardized `features` array.
Higher scores indicate more anomalous rows. Models are stored as ordinary tables.
"""
