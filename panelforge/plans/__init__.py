"""panelforge.plans"""
