"""Forecasting models: one model per process, or a global model shared by all processes."""
