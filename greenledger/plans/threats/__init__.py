"""The pressures and threats that countries report on their protected sites."""
