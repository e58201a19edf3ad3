"""Data sources: landing areas, delivered files and the ad reporting API."""
