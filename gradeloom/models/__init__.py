"""Models fitted to exam results: abilities, provisional marks, fail risk and clusters.

Each predictive model assigns every row a ``role``. It trains on ``train`` rows only, holds out
``test`` rows so that it can be evaluated on every run, and predicts the unlabelled ``open`` rows.
"""
