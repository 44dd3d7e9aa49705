"""Analysis of susceptibility tests and detected elements, joined by sample and drug."""
