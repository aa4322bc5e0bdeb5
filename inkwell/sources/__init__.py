"""File formats: landing chunk files (``.npz``) and IDX image sets."""
