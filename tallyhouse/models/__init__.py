"""The four risk and targeting models, and the decision tables derived from their scores.

To prevent data leakage, all scores are out-of-sample and all features are available at
decision time.
"""
