"""Fitted models: delivery forecasts, learned sentiment, rating effects and warehouse sites."""
