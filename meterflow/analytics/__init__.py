"""Reports and models on stored readings: load, energy, outages, supply quality and data health."""
