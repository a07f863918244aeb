"""panelforge.streaming"""
