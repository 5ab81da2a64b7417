"""Low-cost approximations with known error: sketches, approximate quantiles and samples."""
