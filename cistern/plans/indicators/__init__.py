"""Development indicator pipeline: API response staging, mart loading and correlation analysis."""
