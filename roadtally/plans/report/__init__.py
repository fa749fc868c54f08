"""The monthly report: summary metrics, map layers, rankings and exports."""
