"""panelforge.operators"""
