"""Model training and serving.

Each pass over the data runs as a Spark job, and the driver holds only model parameters. Single shallow trees are
delegated to MLlib. This package covers models that MLlib lacks, that must converge in few passes, or that are
trained hundreds at a time. The training functions accept lists of models, so that all folds, grid points and
ensemble members in a job share each pass instead of scanning the table separately.
"""
