"""Evapotranspiration regression models on May weather conditions."""
