"""DataFrame transformations that extract per-recording features from eye-tracker samples."""
