"""Flatten map extracts and spatially join their points of interest (POIs) to areas and to each other."""
