"""Prediction, imputation, clustering and anomaly detection models for incidents."""
