"""Spatial joins and polygon operations, implemented as equi-joins on grid cells. Edges are straight in lon/lat."""
