"""The credit report and its checks, composed from the general operators."""

from pitreport.plans.pipeline import ReportBuild

__all__ = ["ReportBuild"]
