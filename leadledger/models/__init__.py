"""Scoring, forecasting and estimation models fitted on deal data. All are reproducible."""
