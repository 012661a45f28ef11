"""Spark jobs for nature-conservation registers: protected sites, threats, trees and emissions."""

__version__ = "0.1.0"
