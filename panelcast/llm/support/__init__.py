"""Shared corpus utilities: array and text kernels, packed shuffles, tiled comparisons and connected components."""
