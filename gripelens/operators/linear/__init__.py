"""Train one-vs-rest linear classifiers on sparse vectors.

Spark ML has no modified Huber loss. Here each pass over the examples is one Spark job that
computes the loss and gradient of all classifiers, and L-BFGS needs about twenty passes.
"""
