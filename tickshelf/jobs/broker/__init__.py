"""Jobs for broker pricing, P&L and client offer acceptance."""
