"""panelforge.sources"""
