"""Synthetic pages modelled on common site types. These layouts are held out from extraction training."""

import random
import re

from tests.llm.corpus import prose

# Placeholders: {12} is about 12 words of boilerplate, {links} a link list, and {title}, {top} and {rest} the article.
SITE_TEMPLATES = {
    "blog": """<body class="single has-sidebar"><div id="page" class="site"><a class="skip-link">{3}</a>
        <header id="masthead" class="site-header"><p class="site-title"><a>{2}</a></p><p>{6}</p><nav>{links}</nav>
        </header><div id="content" class="site-content"><div id="primary"><main id="main" class="site-main">
        <article class="post-7 post type-post hentry category-news tag-social"><header class="entry-header">{title}
        </header><div class="entry-content">{top}{rest}<div class="sharedaddy sd-sharing"><h3>{2}</h3>{links}</div>
        </div><footer class="entry-footer">{3}<a>{1}</a></footer></article><div id="comments" class="comments-area">
        <h2>{4}</h2><ol class="comment-list"><li><article class="comment-body"><footer>{5}</footer><p>{40}</p>
        </article></li><li><article class="comment-body"><p>{90}</p></article></li></ol><div id="respond"><form><p>
        {10}</p><textarea></textarea></form></div></div></main></div><aside class="widget-area"><section><h2>{2}
        </h2><p>{30}</p>{links}</section></aside></div><footer id="colophon">{8}</footer></div>""",
    "news": """<div class="c-consent"><p>{35}</p><button>{1}</button></div><div class="l-header">{links}</div>
        <div class="l-grid"><div class="l-col-8"><div class="crumbs"><a>{1}</a> / <a>{1}</a></div>
        <div class="story-wrap">{title}<div class="story-body">{top}<div class="dfp-ad mid"><span>{1}</span><p>{14}
        </p></div>{rest}</div></div><div class="more-stories"><h3>{2}</h3>{links}</div></div><div class="l-col-4">
        <div class="card"><h3><a>{7}</a></h3><p>{15}</p></div><div class="card"><h3><a>{7}</a></h3><p>{15}</p></div>
        </div></div><div class="l-footer">{links}<p>{20}</p></div>""",
    "manual": """<nav class="side-nav">{links}</nav><section class="wrap"><div class="rst"><div role="navigation">
        {links}</div><div role="main" class="document"><div itemprop="articleBody"><section id="getting-started">
        {title}{top}<section id="cookie-handling">{rest}</section></section></div></div><footer><p>{9}</p></footer>
        </div></section>""",
    "tables": """<table><tr><td colspan=2><b>{3}</b></td></tr><tr><td width=150>{links}</td><td>{title}{top}{rest}
        </td></tr></table><hr><center><a>{1}</a> | <a>{1}</a><br><small>{7}</small></center>""",
    "utility": """<div id="root"><div class="flex h-12"><a>{1}</a><div class="ml-auto">{links}</div></div>
        <div class="mx-auto px-4"><div class="prose">{title}{top}{rest}</div></div><div class="bg-gray p-8"><div>
        {links}</div><div class="text-sm">{10}</div></div></div>""",
    "magazine": """<header><h1><a>{2}</a></h1><nav>{links}</nav></header><div class="notice">{18}</div><main>
        <article>{title}{top}<aside class="pull"><p>{20}</p></aside><div class="advert">{12}</div><form><p>{9}</p>
        <input></form>{rest}<section class="comments"><h2>{1}</h2><div><p>{25}</p></div><div><p>{60}</p></div>
        </section></article><aside><h2>{2}</h2><article><h3><a>{6}</a></h3><p>{18}</p></article></aside></main>
        <footer><p>{30}</p></footer>""",
    "wrapped": """<div id="top">{links}</div><div id="wrap"><div id="left"><h4>{2}</h4>{links}</div>
        <div id="middle">{title}<div class="para">{top}</div><div class="sponsored"><a>{8}</a></div>
        <div class="para">{rest}</div></div><div id="reader-comments"><div class="entry"><b>{2}</b><p>{45}</p></div>
        <div class="entry"><b>{2}</b><p>{20}</p></div></div></div><div id="bottom">{12}</div>""",
    "wiki": """<div id="mw-head"><div id="p-personal">{links}</div></div>
        <div id="content" class="mw-body" role="main"><div id="siteNotice">{16}</div>{title}<div id="bodyContent">
        <div class="mw-parser-output">{top}<div id="toc" class="toc"><h2>{1}</h2>{links}</div>{rest}
        <div class="navbox" role="navigation">{links}</div></div><div id="catlinks">{links}</div></div></div>
        <div id="mw-panel">{links}</div><div id="footer"><ul><li>{10}</li><li>{30}</li></ul></div>""",
    "shop": """<div class="announcement-bar"><p>{9}</p></div><div class="navbar navbar-dark">{links}</div>
        <div class="container"><div class="row"><div class="col-md-9">{title}{top}
        <div class="alert alert-info" role="alert">{14}</div>{rest}</div><div class="col-md-3"><div class="well">
        <h4>{2}</h4><p>{25}</p></div></div></div></div><div class="modal fade"><div class="modal-body"><p>{30}</p>
        </div></div><div class="page-footer">{14}</div>""",
    "bare": """<header>{3}{links}</header>{title}{top}<div class="ad">{12}</div>{rest}<div class="comments"><h3>{2}
        </h3><div class="comment"><p>{70}</p></div><div class="comment"><p>{150}</p></div></div><footer>{9}</footer>""",
    "portal": """<div class="x1"><h1>{2}</h1>{links}</div><div class="x2"><p>{28}</p><a>{2}</a></div>
        <div class="x3">{title}{top}{rest}</div><div class="x4"><h3>{2}</h3><div><a>{2}</a><p>{30}</p></div><div><a>
        {2}</a><p>{50}</p></div></div><div class="x5">{links}<p>{12}</p></div>""",
    "letter": """<div class="topbar">{links}</div><main><div class="post"><div class="post-header">{title}</div>
        <div class="available-content"><div class="body markup">{top}<div class="subscription-widget-wrap"><p>{20}
        </p><form><input></form></div>{rest}</div></div></div><section id="comments-section"><div><span>{2}</span>
        <p>{200}</p><p>{100}</p></div></section><section class="more"><article><h2>{6}</h2><p>{22}</p></article>
        </section></main>""",
}


def make_site_page(site, seed):
    """Return the HTML and expected main text of a page generated from the site's template."""
    rng = random.Random(seed)

    def random_words(approx_count):
        return " ".join(
            prose(
                rng.random(),
                rng.randint((approx_count + 1) // 2, approx_count * 3 // 2),
            ).split()
        )

    def fill_placeholder(match):
        if match[1] == "links":
            return (
                "<ul>"
                + "".join(
                    f"<li><a href=#>{random_words(2)}</a></li>"
                    for _ in range(rng.randint(3, 12))
                )
                + "</ul>"
            )
        return article_parts.get(match[1]) or random_words(int(match[1]))

    title = random_words(7)
    paragraphs = [
        random_words(rng.choice([15, 40, 90])) for _ in range(rng.randint(2, 12))
    ]
    split_index = rng.randrange(1, len(paragraphs))
    html_paragraphs = [f"<p>{paragraph}</p>" for paragraph in paragraphs]
    article_parts = {
        "title": f"<h1>{title}</h1>",
        "top": "".join(html_paragraphs[:split_index]),
        "rest": "".join(html_paragraphs[split_index:]),
    }
    return re.sub(r"\{(\w+)\}", fill_placeholder, SITE_TEMPLATES[site]), "\n\n".join(
        [title, *paragraphs]
    )
